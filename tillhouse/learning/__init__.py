"""Machine learning models trained on sales. Data on or after a model's cutoff is used only for evaluation."""
