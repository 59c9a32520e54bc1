"""Reading the store and writing its sorted and partitioned layouts."""
