SELECT * FROM filial_map
