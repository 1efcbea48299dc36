"""Jobs: loads into bronze, the star-schema build, checks, dashboard
refresh, the scheduled daily run, incremental merges and replays. Jobs write
versioned tables through ``retailstar.tables.TableStore``."""
