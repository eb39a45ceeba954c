"""Win prediction and player behaviour models, trained and scored on Spark. Duplicate rows are counted once."""
