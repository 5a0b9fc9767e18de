"""Jobs that write tables: loaders, merges, range reloads and the mart refresh."""
