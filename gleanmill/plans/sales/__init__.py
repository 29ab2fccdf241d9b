"""The sales warehouse: line items, orders, customers and their regions."""
