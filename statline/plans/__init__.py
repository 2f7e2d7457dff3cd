"""Jobs over a data folder, the star-schema refresh and snapshot publishing."""
