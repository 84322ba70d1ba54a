"""Business-day reports, implemented as DataFrame transformations that perform no writes."""
