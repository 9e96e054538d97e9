"""Entity resolution jobs for party names."""
