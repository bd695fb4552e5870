"""DataFrame operators: card extraction, conforming, joins to dimension
tables, sinks and audits."""
