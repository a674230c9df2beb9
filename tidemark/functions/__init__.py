"""Column expressions: text helpers and the customer-feed cleaning rules."""
