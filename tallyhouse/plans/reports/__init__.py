"""Revenue reports by time, product and country."""
