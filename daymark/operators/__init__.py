"""Business rules of the market data model, implemented as DataFrame transformations."""
