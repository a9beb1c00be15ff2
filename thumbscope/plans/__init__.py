"""Review processing logic, expressed as DataFrame transformations."""
