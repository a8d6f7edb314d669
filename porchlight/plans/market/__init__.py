"""Dashboard tables for prices, supply and listing comparisons."""
