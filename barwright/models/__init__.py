"""Statistical models of prices, directions and risk, with their features and evaluation."""
