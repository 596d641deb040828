SELECT serial_number, numeration, port FROM active_parcels JOIN newest_ports USING (numeration)
