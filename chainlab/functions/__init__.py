"""Column expressions: normal distribution, Black-Scholes terms and statistical tails."""
