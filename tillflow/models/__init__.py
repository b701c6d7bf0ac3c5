"""Models trained on the shop's historical data, each with an evaluation metric."""
