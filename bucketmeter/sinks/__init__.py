"""Writers that only add files, so an interrupted run cannot destroy existing data."""
