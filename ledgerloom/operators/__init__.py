"""DataFrame-to-DataFrame transformations that neither read source paths nor publish output."""
