SELECT driver_id, driver_ref, number, code, forename, surname, driver_name, dob, nationality, url,
       loaded_at
FROM named_drivers
