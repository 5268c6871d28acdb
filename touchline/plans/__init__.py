"""Plans: the runnable jobs over a folder of source tables, the refresh and the warehouse."""
