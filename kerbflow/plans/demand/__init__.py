"""Historical trip demand by start time and origin."""
