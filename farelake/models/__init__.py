"""The warehouse's models as pure transformations: staging, base, silver, then the three gold marts."""
