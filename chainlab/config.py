"""Market conventions shared by every job."""

# Annual risk-free rate used by all pricing formulas.
RISK_FREE_RATE = 0.05
# Trading days per year, for annualising daily volatility and Sharpe ratios.
TRADING_DAYS = 252
# Calendar days per year, for time to expiry.
CALENDAR_DAYS = 365
# Shares per listed equity option contract.
CONTRACT_MULTIPLIER = 100
# Smallest time to expiry in years and smallest volatility accepted by batch pricing.
MIN_TIME_TO_EXPIRY = 0.001
MIN_VOLATILITY = 0.01
# Floor of every closed-form option price, one cent.
PRICE_FLOOR = 0.01
# Vendor placeholder volatilities below this are treated as missing.
MIN_VENDOR_IV = 1e-4
# Bars close at 16:00 exchange time; a bar is visible to snapshots from then on.
BAR_CLOSE_HOUR = 16
