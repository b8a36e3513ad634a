"""Models trained on rental history, each evaluated on the rentals after its cutoff date."""
