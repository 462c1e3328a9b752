"""Graph analytics: market basket analysis and customer identity resolution."""
