"""Jobs on the change feed of new, amended and withdrawn reports, which has late and duplicate events."""
