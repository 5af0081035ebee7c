"""DataFrame-to-DataFrame operators: cleaning, nesting, statistics, reports,
ratings analytics, joins and recommendation."""
