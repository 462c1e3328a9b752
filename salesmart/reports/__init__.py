"""Reports on sales, buyers, payments, deliveries and reviews."""
