"""Query plans: the star builder, the report marts, the business questions and the jobs."""
