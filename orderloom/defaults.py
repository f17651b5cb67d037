"""Default shop settings for jobs and reports. Each can be overridden with an argument wherever it is used."""

SHOP_TIMEZONE = "America/Sao_Paulo"
MAIN_CHANNEL = "1"
LOOKBACK_DAYS = 30

# The upstream masks customer emails with aliases that end in this suffix.
MASK_SUFFIX = ".mask.example"
