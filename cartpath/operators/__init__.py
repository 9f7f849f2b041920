"""DataFrame-to-DataFrame operators of the purchase-path job."""
