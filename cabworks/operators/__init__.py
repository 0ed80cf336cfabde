"""DataFrame-to-DataFrame operators of the cleaning and modelling layers."""
