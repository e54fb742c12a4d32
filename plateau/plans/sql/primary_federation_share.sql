SELECT lifter_name, year, primary_federation, federation_proportion FROM panel2
