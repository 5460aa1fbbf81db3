"""Revenue trends: rolling averages, growth, top regions and outliers."""
