"""Entity resolution for company names and ids."""
