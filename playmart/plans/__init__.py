"""Plans: the star-schema builders, analytic queries, reports, graph and model jobs."""
