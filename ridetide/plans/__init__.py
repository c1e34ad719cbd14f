"""Jobs that keep the warehouse up to date: setup, loads, the hourly run, merges and exports."""
