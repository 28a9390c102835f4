"""DataFrame operators that stay parallel and exact under key skew."""
