"""Reports and monitors over the fact table and the customer dimension."""
