"""Statistical models of rate movements and corrections."""
