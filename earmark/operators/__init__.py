"""DataFrame-to-DataFrame operators that are independent of where their inputs are stored."""
