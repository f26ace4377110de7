"""Machine learning jobs for fleet data: prediction, clustering and template mining."""
