SELECT * FROM split_lights
