"""Named reports and table jobs built from the operators."""
