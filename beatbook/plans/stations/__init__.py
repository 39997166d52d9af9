"""Station coverage analysis and optimisation of station locations and area boundaries."""
