"""Column expressions for IPv4 (``ipv4``) and IPv6 (``ipv6``) addresses."""
