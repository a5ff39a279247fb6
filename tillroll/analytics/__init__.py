"""Reports on customers, products, baskets, returns and sales."""
