"""Multi-step plans over several tables: id-family migrations and rollbacks,
dependent-object rebuilds, layout rebuilds and statistics profiles."""
