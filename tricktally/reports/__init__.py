"""Reports on hands, calls and the exchange of cards."""
