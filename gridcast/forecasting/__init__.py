"""Penalised autoregression for every series of a panel, fitted and scored as Spark jobs."""
