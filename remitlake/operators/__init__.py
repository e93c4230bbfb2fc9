"""DataFrame-to-DataFrame operators. They do no I/O and never collect to the driver."""
