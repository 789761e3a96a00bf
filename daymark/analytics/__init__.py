"""Reports on prices, instruments and portfolios."""
