"""Small synthetic datasets for the tests."""
