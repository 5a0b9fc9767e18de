"""Named models, marts and reports, composed from the operators."""
