"""Match and player models trained with Spark ML."""
