"""End-to-end loads, reports and programs composed from the operators."""
