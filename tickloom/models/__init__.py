"""Statistical models of returns, liquidity, activity and corrections."""
