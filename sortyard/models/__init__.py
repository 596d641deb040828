"""Statistical models of parcels, depots and ports. Each is fitted by a few aggregations."""
