"""Revenue, product and customer data marts, built from valid sales."""
