"""Entity resolution jobs that match records for the same purchase, address, household or person."""
