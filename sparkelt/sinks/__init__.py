"""Writers: stored tables that are swapped in only when complete, views, CSV."""
