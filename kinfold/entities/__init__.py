"""Built-in entity configurations for customers, companies, products and suppliers."""
