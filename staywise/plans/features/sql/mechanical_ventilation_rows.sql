-- Records of ventilation through a tube or a tracheostomy.
SELECT * FROM therapy_intervals WHERE therapy = 'ventilation' AND ventilation_status IN ('InvasiveVent', 'Trach')
