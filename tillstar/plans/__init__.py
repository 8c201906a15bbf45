"""Plans over the extract and the star: cleaning, modelling, refresh and reports."""
