"""Reading the inputs, conforming the billing extracts, and storing tables."""
